"""Operators that turn web pages and raw documents into training data for language models.

Each module implements one DataFrame operator; ``jobs`` applies them to the tables in a corpus directory.
The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
