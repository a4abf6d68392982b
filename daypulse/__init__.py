"""daypulse: daily shop features from payment and view event logs, on Spark.

``daypulse.jobs`` holds ready-to-run jobs of ``(spark, input_folder)``; the
subpackages hold the DataFrame building blocks they are made of.
"""

__version__ = "0.1.0"
