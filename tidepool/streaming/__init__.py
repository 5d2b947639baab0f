"""Structured Streaming forms of the analyses.

* ``runner``   - stream jobs, exactly-once append tables, update emission logs,
  checkpoints, and the end-of-input marker
* ``windowed`` - windowed counts, distinct counts, rankings and word counts
* ``stateful`` - keyed, ordered processors with state and event-time timeouts
"""
