"""Batch jobs that compose operators, write the results to a warehouse and log their actions."""
