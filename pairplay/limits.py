"""Size thresholds that select a job's plan. They bound memory and task time; results differ only by rounding.

Each is compared with a measured size and has an exact, fully distributed fallback when exceeded.
"""

# Maximum size of a factor table to broadcast as a matrix. Larger tables are partitioned across tasks.
BROADCAST_BYTES = 64 << 20

# Blocks of totals are sized so that the vectors they reference fit in this limit even if all are distinct.
BLOCK_BYTES = 768 << 20

# Maximum rows for broadcasting a table with one row per file or split. Larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000

# Number of vectors from each side per task when two factor tables are scored in tiles.
TILE_SIDE = 100_000

# Average cell size for nearest-neighbour search on tables with more than TILE_SIDE vectors.
VECTORS_PER_CELL = 5_000

# Fraction of rows sampled to detect skewed keys that need salting when joining two large tables.
SKEW_SAMPLE_FRACTION = 0.01

# A user or artist with more rows than this is split into several groups.
ROWS_PER_GROUP = 100_000

# In training, a list is split across all blocks once it would average more than this many totals per block.
ROWS_PER_PART = 50

# Target rows per task when repartitioning before grouping on a nearly unique key.
ROWS_PER_TASK = 2_000_000

# Clusters are contracted until at most this many edges remain, which a single task then resolves.
LINKS_PER_TASK = 500_000

# A load compacts a table's smallest files, up to this total size, along with the files it must rewrite.
SWEPT_BYTES = 64 << 20
