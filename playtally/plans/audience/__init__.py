"""Audience analytics: activity over time, retention, sessions and listening habits."""
