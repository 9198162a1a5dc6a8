"""Text normalisation and event-type bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.schema import FUNNEL_STEPS, STAGED_KEEP, STAGED_OTHER


def lower_text(text: Column) -> Column:
    """Lower-case by Unicode rules without trimming: blanks and look-alikes survive."""
    return F.lower(text)


def stage_type(event_type: Column, keep: Sequence[str] = STAGED_KEEP) -> Column:
    """Exact, case-sensitive bucketing: kept types pass, everything else is 'other'."""
    return F.when(event_type.isin(list(keep)), event_type).otherwise(F.lit(STAGED_OTHER))


def step_position(event_type: Column, steps: Sequence[str] = FUNNEL_STEPS) -> Column:
    """1-based position of a type in the funnel (0 when absent), as BIGINT."""
    return F.array_position(F.array(*[F.lit(s) for s in steps]), event_type).cast("long")
