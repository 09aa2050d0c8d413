"""faultline: find the cause of bad live-video uploads with Spark.

Correlates publisher and relay logs with the relay-server inventory, blames
machine rooms or single servers for bad uploads, sets that traffic aside, then
blames ISP regions or single devices for what remains -- minute by minute,
in batch replay or as a Structured Streaming job.
"""
