"""sendlens: email-marketing analytics on Spark.

Turns the landed records of an email-marketing account (event log, campaign,
flow, metric and template pages, pre-aggregated metric exports) into the
warehouse tables a reporting team works from: daily engagement and revenue
facts per campaign and flow, flat campaign and audience tables, a calendar,
and a template store with image bookkeeping. Every job is a DataFrame plan;
only sinks trigger actions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
