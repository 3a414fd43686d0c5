"""End-to-end batch jobs, composed from the operators, that read and write a corpus."""
