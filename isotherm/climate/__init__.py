"""Climate analyses built on daily and monthly station summaries: indices, normals, trends and robust statistics."""
