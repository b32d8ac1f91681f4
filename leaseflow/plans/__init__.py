"""Named queries and jobs that wire sources and operators together."""
