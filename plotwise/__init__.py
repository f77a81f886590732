"""plotwise: spatial home-valuation jobs on Spark DataFrames.

The package turns raw assessor sale records, census tract estimates and map
layers into per-home features, fits and validates linear price models, and
measures where their errors cluster, as DataFrame jobs that partition and
shuffle the work across a cluster.

Sub-packages:

* ``sources``   - table loading, GeoJSON/KML/census parsing, CSV and table sinks
* ``functions`` - column expressions: projection, polygon geometry, t tails
* ``operators`` - joins, nearest-neighbour search, ranking, profiling, OLS,
  spatial statistics
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - scoring of newly landed home records as a stream
"""

__version__ = "0.1.0"
