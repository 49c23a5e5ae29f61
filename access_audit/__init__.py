"""Sign-in and access auditing on Spark.

Decides what happened to every recorded sign-in attempt of a point-of-sale
staff sign-in page, tracks the browser sessions it writes, checks the staff
profile table and its change feed, and reports failures, abuse and usage,
as DataFrame jobs and Structured Streaming jobs. See the README for a tour.
"""
