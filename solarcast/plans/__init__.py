"""Job definitions. Each job takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write output also take `output_dir`, and date-dependent jobs take `as_of`.
"""

from datetime import date

# Jobs never read the system clock, so reruns are deterministic. This default applies when `as_of`
# is omitted; the CLI always passes it explicitly.
DEFAULT_AS_OF = date(2025, 10, 29)
