"""lexistaff: Spark jobs for a translation agency's staffing data.

The package loads the agency's task history, translator schedules, rates and
client terms, cleans and audits them, serves sorted pages and grid views, and
matches incoming task requests to ranked translators. Every job is a plain
function from DataFrames (or a session and a folder of tables) to a DataFrame,
so Catalyst plans the whole chain.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run inside tasks (the workbook decoder, the
# stateful duplicate check of the request intake) are shipped by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
