"""pingroute: device location tracking on Spark.

Raw GPS messages are decoded into typed pings, each device's pings are judged
against its last accepted position, and the accepted updates are encoded,
addressed to a relay and gated by viewer subscriptions. Everything is a
DataFrame transformation; streaming variants run the same rules under
Structured Streaming with restartable state.

The package registers itself with PySpark's cloudpickle to be pickled by
value, so the few Python tasks (the acceptance fold, the HTTP sink) run on
executors that do not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
