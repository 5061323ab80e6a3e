"""Discharge-letter timeliness analytics on Apache Spark.

The package measures how soon after a hospital discharge the discharge letter
is validated and sent.  It builds the cohort of eligible (stay, letter) pairs
from health-record (EHR) extracts, reconciles send dates between the EHR outbox
and an external delivery gateway, finds requested stays missing from either
system, and reports delay statistics, same-day validation rates and per-service
scorecards.

Every operator is a DataFrame-in, DataFrame-out function; nothing collects
data to the driver.  ``letterlag.plans.jobs`` exposes one ``(spark, data_dir)``
function per report.
"""

from letterlag.config import Rules, SiteRules

__all__ = ["Rules", "SiteRules"]
