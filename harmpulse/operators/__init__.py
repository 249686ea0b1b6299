"""DataFrame -> DataFrame operators: filters, aggregates, windows, picks, matrices.

Series operators take ``by``, the list of series key columns: ``[]`` gives one
pooled whole-hospital series, ``["unit"]`` one series per unit in the same job.
"""
