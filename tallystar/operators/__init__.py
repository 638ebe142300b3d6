"""General DataFrame operators used by the sales plans.

Each takes DataFrames and column names and returns a DataFrame; none collects
data to the driver.
"""

from tallystar.operators.calendar import calendar_attributes, date_spine
from tallystar.operators.dedup import first_per_key, first_position_per_key
from tallystar.operators.vote import modal_value, vote_counts

__all__ = [
    "calendar_attributes", "date_spine", "first_per_key",
    "first_position_per_key", "modal_value", "vote_counts",
]
