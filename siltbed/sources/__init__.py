"""Sources for messages, writer schemas and consumer offsets."""
