"""Column expressions for the three stages of the purchase funnel."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.measures import Measure, total

VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

# Maps each count column to the event type it counts.
STAGES = {"views": VIEW, "adds": ADD_TO_CART, "purchases": PURCHASE}


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches any of the given types."""
    return F.col("event_type").isin(*event_types)


def event_time_if_type(event_type: str) -> Column:
    """Return ``event_ts`` for events of the given type, otherwise null."""
    return F.when(is_event_type(event_type), F.col("event_ts"))


def stage_counts(weight: Column | int = 1) -> dict[str, Measure]:
    """Build the ``views``, ``adds`` and ``purchases`` measures, weighting each event by ``weight``."""
    return {
        name: total(F.when(is_event_type(stage), weight).otherwise(0))
        for name, stage in STAGES.items()
    }


def conversion_rates() -> dict[str, Column]:
    """Return the conversion rates between consecutive stages; null where the earlier stage has no events."""
    return {
        "view_to_add_rate": F.try_divide("adds", "views"),
        "add_to_purchase_rate": F.try_divide("purchases", "adds"),
    }
