"""Portfolio analyses implemented as DataFrame transformations.

An argument called ``book`` is a cleaned loan book (see ``cleaning.clean_book``). Where it is typed
``Book`` it may also be a ``totals.Rollup``, which lets many reports share one scan.
"""
