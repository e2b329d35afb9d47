"""carecascade: Spark jobs for longitudinal HIV/TB patient registers.

The package cleans raw register exports, links visits to laboratory results,
drug episodes and transfers with band, as-of and interval joins, reconstructs
treatment regimens and computes screening and viral-load cascades, enrolment
and transfer reports and data-quality audits.  Every job is a lazy Spark
DataFrame plan built from Spark's own operators.
"""

from carecascade.session import build_session
from carecascade.plans.register import Register

__all__ = ["Register", "build_session"]
