"""Column expressions that reproduce the service's text rules exactly.

Spark's own ``trim``, ``lower``, ``url_encode`` and JSON readers each differ from
the service's rules in small ways; the fixes live here, in one place.
"""
