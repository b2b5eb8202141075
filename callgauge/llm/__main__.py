"""Run as ``python -m callgauge.llm``, or pass this file to spark-submit."""

from callgauge.llm.cli import main

if __name__ == "__main__":
    main()
