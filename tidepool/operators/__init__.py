"""Reusable distributed operators.

* ``windows``  - tumbling and sliding time windows without row expansion
* ``ranking``  - top-N per group with a pre-shuffle limit
* ``ordered``  - running totals, row numbers and neighbours that split hot keys
* ``progress`` - watermarks and lateness classes from arrival order
* ``sessions`` - session and count windows
* ``distinct`` - exact, bitmap and approximate distinct counts
* ``routing``  - labels, branches, side outputs, merges and unions
* ``udf``      - user functions: scalar, with set-up/tear-down, accumulators,
  whole-window functions
"""
