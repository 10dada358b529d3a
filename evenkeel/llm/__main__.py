from evenkeel.cli import main
from evenkeel.llm import jobs

if __name__ == "__main__":
    main(known={name: getattr(jobs, name) for name in jobs.__all__})
