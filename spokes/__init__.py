"""spokes: sales analytics for a bicycle-and-parts seller, written as Spark jobs.

The package reads the seller's operational extracts (customers, addresses,
products, the category tree, models and descriptions, order headers and
lines, the discount-offer file and the entity change-request feed) and
answers the questions the sales team asks of them: rankings, trends,
segments, report measures, integrity checks, bulk changes and streaming
upkeep.  Every job is a DataFrame plan that Catalyst optimises; nothing is
collected to the driver.

Layout:

* ``spokes.sources``    table specs, typed readers, writers, offer parser,
                        JDBC extraction and the semantic-model snapshot
* ``spokes.functions``  column expressions shared by the jobs (money,
                        text comparison, status text, JSON bodies)
* ``spokes.operators``  the analytical, catalog, integrity, change and
                        entity-feed operators (DataFrame in, DataFrame out)
* ``spokes.plans``      the report model: measures, relationships, cards
* ``spokes.streaming``  Structured Streaming versions of the feed jobs
* ``spokes.jobs``       one ``(spark, data_dir)`` entry per job
"""

__version__ = "0.1.0"
