"""Find busy bus stops that are far from rail, on Spark.

The package turns raw stop, station, zone, ridership and population tables
into an accessibility table (each stop with its nearest populated zone and
its distance to the nearest rail station), scores the stops that lie at
least a kilometre from rail on population, demand and distance, and reports
the most underserved ones, with what-if re-weighting, zone roll-ups,
correlations and data-quality side tables.
"""

__version__ = "0.1.0"
