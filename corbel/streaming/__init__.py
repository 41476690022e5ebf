"""Structured Streaming jobs over keyed record topics."""
