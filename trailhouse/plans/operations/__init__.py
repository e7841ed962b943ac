"""Operational monitoring of the tracking system: gateway and stream health, clock skew and abusive traffic."""
