"""Graph operators on regular mazes. A *passage* is an edge between neighbours with no wall between.

A route can be thousands of moves long, which rules out one Spark join per move. Instead, Spark
distributes tiles (`operators.tiles`), and each task processes a batch of tiles with vectorized
NumPy operations (`kernels`, `batch`). Values that propagate across tile boundaries are computed
first, on a much smaller junction graph (`network`). `labels` combines the two stages and returns
one row per square, from which `routes` and `structure` build their reports.
"""
