"""reelspark: film-activity analytics on Apache Spark.

Batch jobs, Structured Streaming jobs and ranked views over a film catalogue,
users' watch histories, a watch-event message log, comments, reviews, cinema
programmes and quiz data. Everything runs as DataFrame / SQL work so Catalyst
and adaptive execution choose the physical plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
