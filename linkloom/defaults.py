"""Default PageRank parameters."""

# Number of power iterations, damping factor (probability of following a link), and rows per report.
ITERATIONS = 25
BETA = 0.85
TOP_K = 10
