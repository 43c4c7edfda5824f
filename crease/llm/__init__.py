"""Operators that turn raw web text into language-model training data.

Each module holds one operator that works on a DataFrame of documents
(``doc_id``, ``text``, ``source``, ``lang``), pages or benchmark items, and a
job that applies it to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Executors may lack this package: functions sent to Python workers travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
