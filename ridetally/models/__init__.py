"""Models of fares, durations, tips and demand. Each is fitted on aggregates of all the trips."""
