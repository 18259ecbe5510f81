"""orderpulse: order-status alerts computed with Spark.

From an append-only order event log and its lookup tables the library finds
open orders whose latest events call for a notification, drops orders a later
event already settled, attaches the latest receipt and product, removes what
the sent log already holds and turns the rest into one message per rule-1 alert
or one numbered digest per recipient.  Every step is a DataFrame transformation
so the same code runs as an hourly batch job or inside a Structured Streaming
``foreachBatch``.
"""

from orderpulse.config import AlertSettings, Rule, DEFAULT_SETTINGS
from orderpulse.sources.tables import Tables, read_tables
from orderpulse.plans.alert_plan import AlertPlan

__all__ = ["AlertSettings", "Rule", "DEFAULT_SETTINGS", "Tables", "read_tables", "AlertPlan"]
