"""Restartable jobs: streaming queries with checkpoints and idempotent, publish-after-success sinks."""
