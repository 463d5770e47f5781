"""Sample-request fulfilment reporting on Spark.

From a tracker of request lines (one row per requested item) the library
resolves each request's final status through a rule table, collapses lines
to request facts, counts a fulfilment funnel and return reasons per area,
zone and division, checks that those counts reconcile, writes one line-level
extract per zone or division, and prepares one message per group.

Every job is a ``DataFrame -> DataFrame`` function; the sub-packages hold:

``functions``  column expressions (text normalisation, dates, buckets)
``sources``    table readers, the tracker loader, report-file listings
``operators``  rules, facts, funnels, labels, extracts, checks, grids, outbox
``plans``      end-to-end runs that write files and a manifest
``streaming``  jobs that keep results current as export files arrive
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
