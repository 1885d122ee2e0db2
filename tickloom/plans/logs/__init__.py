"""Error detection in job logs. Alerts are written as records; no notifications are sent."""
