"""Orchestration of warehouse jobs in dependency order."""
