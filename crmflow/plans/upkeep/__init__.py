"""Table maintenance jobs: schema evolution, record flagging, retention and erasure."""
