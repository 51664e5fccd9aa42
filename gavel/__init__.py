"""gavel: behavioural bot screening for auction bid logs, built on Spark DataFrames.

The package turns a raw bid log into one behavioural profile per bidder, prepares
stratified and class-balanced training sets, trains and applies a feed-forward
classifier with Spark MLlib, and evaluates score tables with exact ranking metrics.

Layout:
  sources/    readers and writers for bid logs, rosters, uploads and profile tables
  functions/  column expressions shared by the operators
  operators/  DataFrame -> DataFrame building blocks (sequences, features, metrics)
  plans/      end-to-end jobs over a folder of tables
  streaming/  Structured Streaming jobs over the bid log and upload drops
"""

__version__ = "0.1.0"
