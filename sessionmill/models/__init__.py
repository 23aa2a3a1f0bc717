"""Models fitted to event data: pause durations, late-arriving volume, users and next actions."""
