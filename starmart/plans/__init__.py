"""The batch jobs that build, maintain and publish the warehouse."""
