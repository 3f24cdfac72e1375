"""Batch jobs that process their inputs and publish the results to an output directory."""
