"""Time helpers for wall-clock timestamps without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURSOR_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def round_to_second(ts: Column) -> Column:
    """Round half up to whole seconds (10:00:00.5 gives 10:00:01), keeping the zone-less type."""
    return F.date_trunc("SECOND", ts + F.expr("INTERVAL 500 MILLISECONDS")).cast("timestamp_ntz")


def parse_wall_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f…]`` at microsecond precision; unparseable text gives NULL."""
    return text.try_cast("timestamp_ntz")


def cursor_text(ts: Column) -> Column:
    """A time cursor as text at full precision."""
    return F.date_format(ts, CURSOR_FORMAT)
