"""tallyline: a Spark warehouse for food-delivery orders, bonuses and courier payouts.

Raw sources (order-system document exports, a bonus system's tables and outbox,
and a delivery service's paged API) are landed incrementally into staging,
normalised into a snowflake of dimensions and facts with stable surrogate keys,
checked by data-quality jobs, and summarised into two marts: a daily restaurant
settlement and a monthly courier payout, both in exact decimal arithmetic.

Layout:

- ``functions``: column expressions (canonical JSON, money rounding, fee tiers, time rounding)
- ``sources``: declared source schemas, cursor scans and the paged-API data source
- ``operators``: merges, surrogate keys, load cursors and data-quality primitives
- ``plans``: staging, detail and mart loads, quality jobs and whole refreshes
- ``streaming``: Structured Streaming versions of the staging loads and marts
"""

from tallyline.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
