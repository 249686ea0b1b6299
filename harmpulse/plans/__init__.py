"""Composite reports built from the operators: what a user of the library calls.

- ``dashboard``: the control-chart pipeline (centred mean, z-score verdict, burden hotspot).
- ``median``: the per-unit trailing-median pipeline, its roll-up, trend and anomaly briefs.
- ``raw``: kinetics of unsmoothed totals, drill-down and per-unit diagnosis.
- ``requests``: every stored brief request answered with its own parameters in one job.
"""
