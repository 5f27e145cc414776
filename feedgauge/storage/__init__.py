"""Write results to shared storage so that interrupted jobs can be safely rerun."""
