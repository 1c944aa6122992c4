"""Models trained on the archive to baseline normal behaviour and find the root causes of faults."""
