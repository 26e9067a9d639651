"""Account jobs: current state, history, device identity resolution and data erasure."""
