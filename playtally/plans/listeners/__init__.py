"""Listener analytics: profiles, tastes, segments and cohorts."""
