"""climatlas: a county climate atlas built as Spark DataFrame jobs.

Daily model grids are reduced to county annual means, annual tables are read from
downloaded CSV files, and maps, series, baselines and ensemble statistics are computed
from them, all as lazy DataFrame plans that Spark optimises and distributes.
"""
