"""DataFrame transformations.

Unless documented otherwise, operators expect identifiers that are already cleaned, either
read from a snapshot or passed through ``functions.ids.clean_ids``.
"""
