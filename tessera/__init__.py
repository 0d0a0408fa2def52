"""tessera: text, graph, matrix and sparse click-model jobs on Spark DataFrames.

Every operator takes and returns DataFrames and leaves physical planning to
Catalyst. Python runs on executors only where Spark has no built-in operator
for the work: decoding framed binary record files, dense matrix blocks and
sequential local SGD within a shard.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
