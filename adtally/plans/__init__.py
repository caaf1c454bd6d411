"""Named jobs over a folder of log tables.

Each public function takes ``(spark, root)``, reads the tables it needs under
``root`` and returns the result as a lazy DataFrame.

- :mod:`adtally.plans.hourly`: the media, DSP, impression and click hourly
  reports, their per-row forms, daily rollups, 64-bit-id and test-flag
  variants, the deduplicated media report and the rows reports leave out.
- :mod:`adtally.plans.kpis`: fill, win, timeout and error rates, latency and
  its percentiles, click-through, margins, top ad spaces, invalid traffic,
  the policy funnel, win-notice reconciliation, revenue per platform,
  zero-measure keys and distinct requests.
- :mod:`adtally.plans.trading`: click attribution, outages of buying
  platforms, floor prices and traffic forecasts.
- :mod:`adtally.plans.audience`: devices joined from their identifiers,
  campaign reach and audiences that media share.
- :mod:`adtally.plans.audits`: id narrowing and its collisions, arrival
  delays and late rows, duplicate deliveries.
- :mod:`adtally.plans.deltas`: reading, checking and compacting the tracker
  report table written as micro-batch deltas.
- :mod:`adtally.plans.messages`: decoding the topic archive, quarantine,
  intake, encoding back to wire datums, and date-range backfills.
- :mod:`adtally.plans.reference_sql`: the batch jobs stated in SQL.
"""
