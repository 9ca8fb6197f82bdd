"""Domain plans: each module turns input tables into report tables with DataFrame operators.

Modules end with jobs that take ``(spark, data_dir)``, read the input tables
from that folder and return the result DataFrame.
"""
