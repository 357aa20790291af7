"""Entity analytics over archives of short annotated posts, on Spark.

Posts arrive annotated with a time, linked entities and a sentiment pair.  The
package measures how popular, liked, emotional and controversial an entity is,
how it is connected to other entities, and in which periods those measures
peak; and it prepares such archives (parsing raw crawl lines, filtering spam,
partitioning by date, pseudonymising users, reporting statistics).

Layout: ``sources`` reads tables and raw lines, ``functions`` holds column
expressions, ``operators`` the DataFrame-to-DataFrame jobs, ``plans`` the
runnable jobs with their writes, ``streaming`` the continuous versions.
"""

__version__ = "0.1.0"
