"""Store maintenance: shards, corrections, extracts, exports, profiling and versioned publishing."""
