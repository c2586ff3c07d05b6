"""netwatch: network intrusion analytics on Spark.

Parse and validate connection logs and topic messages, train and serve attack
classifiers, score batches and streams, rank unusual traffic, and report the
attack share by family and signature -- all as DataFrame, Spark ML and
Structured Streaming jobs.
"""
