from quotesieve.cli import main

main()
