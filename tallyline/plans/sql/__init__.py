"""Reference SQL (DuckDB dialect) stating what some jobs return, straight from the source tables.

Each file is named for the job it restates and reads the source tables as
views named after them. The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_QUERIES = (
    "canonical_documents",
    "courier_delivery_fees",
    "courier_payouts",
    "load_dm_courier",
    "load_dm_restaurants",
    "load_dm_timestamps",
    "load_dm_users",
    "load_dm_deliveries",
    "load_dm_delivery_address",
    "load_dm_delivery_ts",
    "load_fct_delivery",
    "settlement_report",
    "stage_bonus_events",
    "stage_bonus_ranks",
    "stage_bonus_users",
    "stage_order_documents",
    "stage_restaurant_documents",
    "stage_user_documents",
    "tiered_courier_fee",
)


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
