"""Readers and writers: input tables, job outputs, CSV exports, Kafka topics and JDBC databases."""
