"""Request objects for run queries and the scheduled jobs that chain operators together."""
