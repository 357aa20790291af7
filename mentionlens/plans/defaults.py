"""Default parameters of the runnable jobs.

The jobs in :mod:`mentionlens.plans` take every parameter as a keyword
argument; these defaults are the archive's standing example analysis (a
five-week span around a burst of one frequent entity, a one-week span for
connectedness, one calendar year for the list jobs).
"""

ENTITY = "Marlo_Vintrell"
SECOND_ENTITY = "Kestrune_Accord"
SPAN = ("2015-10-01", "2015-11-04")
CONNECTEDNESS_SPAN = ("2015-10-01", "2015-10-07")
YEAR_SPAN = ("2015-01-01", "2015-12-31")
DELTA = 2.0
K = 10
TOP_N = 3
PERIOD_DAYS = 10
WATCHLIST = "politics"
SEARCHES = ("election debate", "music festival tonight", "hospital strike")

# Archive span of the indexing jobs.
INDEX_MONTHS = ("2013-01", "2017-02")
INDEX_DAYS = ("2013-01-01", "2017-04-01")
PUBLISH_MONTHS = ("2013-01", "2017-01")
# Crawl batches up to this day form the existing archive in the merge job.
ARCHIVE_CUTOFF_BATCH = "2016-12-31"

# Spam model.
NUM_FEATURES = 1_500_000
HAM_FRACTION = 0.23
SEED = 42
