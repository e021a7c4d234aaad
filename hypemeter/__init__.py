"""hypemeter: daily attention scores for named entities (video games) on Spark.

The library reads raw crawled text lines (news and forum posts, a discussion
board, popularity charts, an alias catalog, weighted keywords and display
labels), turns them into daily term counts, a weighted many-to-many entity
dictionary and consolidated chart positions, and combines them into one score
per entity and day.  Every step is a DataFrame -> DataFrame function so that
Catalyst plans a whole job at once.
"""

__version__ = "0.1.0"
