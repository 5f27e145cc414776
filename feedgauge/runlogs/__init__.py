"""Write and analyse the run logs of scheduled jobs.

Line counts can be heavily skewed towards one log, so no step sorts or collects an entire log.
"""

# Line numbers are unique within a log, so the divisor caps the number of lines per block.
LINE_BLOCK = "line_no DIV 4096"
