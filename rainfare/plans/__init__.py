"""Lakehouse batch jobs that publish messages and build the bronze, silver and gold layers."""
