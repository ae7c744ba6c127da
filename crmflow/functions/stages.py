"""Constants and column expressions for deal stages."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, equal_null, lit, nullif, when

WON = "closedwon"
LOST = "closedlost"
FUNNEL_STAGES = ("prospect", "qualified", "demo", "proposal", "contract", WON)


def is_won(stage: str = "dealstage") -> Column:
    """Return whether the deal is won; never null."""
    return equal_null(stage, lit(WON))


def is_lost(stage: str = "dealstage") -> Column:
    """Return whether the deal is lost; never null."""
    return equal_null(stage, lit(LOST))


def is_closed(stage: str = "dealstage") -> Column:
    """Return whether the deal is won or lost; never null."""
    return is_won(stage) | is_lost(stage)


def is_open(stage: str = "dealstage") -> Column:
    """Return whether the deal is open. Null and unknown stages count as open."""
    return ~is_closed(stage)


def deal_status(stage: str = "dealstage") -> Column:
    """Map the deal stage to ``won``, ``lost`` or ``open``."""
    return when(is_won(stage), "won").when(is_lost(stage), "lost").otherwise("open")


def funnel_step(stage: str = "dealstage") -> Column:
    """Return the stage's 1-based funnel position, or null if it is not a funnel stage."""
    return nullif(array_position(lit(list(FUNNEL_STAGES)), col(stage)), lit(0))
