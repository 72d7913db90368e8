"""Vehicle-listing analytics on Spark.

Batch analyses of dealer listings (cleaning, de-duplication, time on market,
discounts, depreciation, mileage, ad volume, leading brands) and Structured
Streaming jobs over classified-ad message feeds (VIN validation, running and
sliding-window statistics). Every analysis is a ``DataFrame -> DataFrame``
function built from Spark's own expressions; I/O stays in ``sources`` and the
job wiring in ``plans`` and ``streaming``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
